"""HTML-derived jobs against plain-Python versions of their rules on the smallest stored tables.

The Python versions walk each parsed page in order with loops and dicts, the
way one would check a handful of pages by hand; the Spark jobs must agree.
"""

import os
import re
from urllib.parse import urljoin

import duckdb
import pytest

from dirweave.config import (BANNED_CRAWL, BLOCK_CARD, BLOCK_IFRAME, BUTTON_LABELS,
                             CATEGORY_LABELS, CONTACT_PATHS_URL_FIRST, DIRECTORY_HOSTS, PHONE_PATTERN)
from dirweave.functions.html import Document
from dirweave.plans import crawl_jobs, page_jobs

ADDR = re.compile(r"^(.+?)\s*,\s*([A-Za-z'.\-\s]+)\s*,\s*(NJ)\s*(\d{5})?")


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(sf, sql):
    con = duckdb.connect()
    for t in ("map_pages", "site_fetches", "listings", "search_pages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def frames(sf):
    out = {}
    for page_id, frame_no, url, html in rows(sf, "SELECT page_id, frame_no, url, html FROM map_pages"):
        out[(page_id, frame_no)] = (url, Document(html, "Get Directions"))
    return out


def is_addr(t):
    return "NJ" in t and (", NJ" in t or ("," in t and re.search(r"\b\d{5}\b", t) is not None))


def loose(t):
    m = ADDR.match(t)
    if not m:
        return None, None, None, None
    return m.group(1).strip(" ,") or None, m.group(2).strip(" ,") or None, "NJ", m.group(4)


def is_empty(v):
    return v is None or not v.strip()


def fmt(p):
    d = re.sub(r"[^0-9]", "", p)
    if len(d) == 11 and d.startswith("1"):
        d = d[1:]
    return f"({d[:3]}) {d[3:6]}-{d[6:]}" if len(d) == 10 else None


def usable(h, block):
    return h.startswith("http") and not any(b in h.lower() for b in block)


def key(r):
    return tuple("" if v is None else v for v in r)


def spark_rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_line_listings(spark, sf):
    expect = []
    for (pid, fno), (url, doc) in frames(sf).items():
        lines = doc.lines
        cands = [urljoin(url, h) for h in doc.links]
        cands = [h for h in cands if h.startswith("http") and not any(b in h.lower() for b in BLOCK_IFRAME)]
        seen = set()
        for pos, text in enumerate(lines):
            if not is_addr(text):
                continue
            name = None
            for prev in reversed(lines[:pos]):
                if len(prev.strip()) > 2 and "dispensary" not in prev.lower():
                    name = prev
                    break
            context = " ".join(lines[max(0, pos - 3):pos + 4]).lower()
            website = None
            for h in cands:
                dom = re.sub(r"^https?://", "", h.lower())
                dom = re.sub(r"^www\.", "", dom).split("/")[0]
                if dom and dom in context:
                    website = h
                    break
            street, city, state, zip_ = loose(text)
            if not name or not (street or city):
                continue
            key = (name.strip().lower(), (street or "").strip().lower())
            if key in seen:
                continue
            seen.add(key)
            expect.append((pid, fno, pos, name, street, city, state, zip_, website, url))
    cols = ["page_id", "frame_no", "pos", "name", "street", "city", "state", "zip", "website", "source"]
    assert spark_rows(page_jobs.line_listings(spark, sf), cols) == sorted(expect)


def test_card_listings_and_categories(spark, sf):
    expect, cats = [], []
    for (pid, fno), (url, doc) in frames(sf).items():
        category = None
        heads = {}
        for pos, text in enumerate(doc.lines):
            low = text.strip().lower()
            for c, labels in CATEGORY_LABELS.items():
                if low in labels:
                    heads[pos] = c
        for c in doc.cards():
            el = doc.elements[c]
            lines = doc.lines[el.line_start:el.line_end]
            if not lines:
                continue
            pos = el.line_start
            category = None
            for p in sorted(heads):
                if p < pos:
                    category = heads[p]
            cats.append((pid, fno, pos, category))
            hrefs = [urljoin(url, h) for h in doc.links[el.link_start:el.link_end]]
            name = next((x for x in lines if x.lower() not in BUTTON_LABELS), None)
            addr = next((x for x in lines if is_addr(x)), None)
            if name is None or addr is None:
                if len(lines) < 2:
                    continue
                name = name if name is not None else lines[0]
                addr = addr if addr is not None else lines[1]
            street, city, state, zip_ = loose(addr)
            website = next((h for h in hrefs if usable(h, BLOCK_CARD)), None)
            if name and (street or city):
                expect.append((pid, fno, pos, name, street, city, state, zip_, website, url))
    cols = ["page_id", "frame_no", "pos", "name", "street", "city", "state", "zip", "website", "source"]
    assert spark_rows(page_jobs.card_listings(spark, sf), cols) == sorted(expect)
    assert spark_rows(page_jobs.tag_categories(spark, sf), ["page_id", "frame_no", "pos", "category"]) == \
        sorted(cats)


def latest_pages(sf):
    best = {}
    for url, status, final, fetched, html in rows(sf, "SELECT request_url, status, final_url, fetched_at, "
                                                      "html FROM site_fetches"):
        k = (fetched, html is not None, html or "")
        if url not in best or k > best[url][0]:
            best[url] = (k, status, final, html)
    out = {}
    for url, (_, status, final, html) in best.items():
        if status is not None and status < 400 and html is not None:
            doc = Document(html)
            tels = [fmt(h) for h in doc.links if h.startswith("tel:")]
            tels = [p for p in tels if p]
            text = [fmt(m.group(0)) for m in re.finditer(PHONE_PATTERN, " ".join(doc.lines))]
            text = [p for p in text if p]
            chosen = tels if tels else text
            phones = list(dict.fromkeys(chosen))
            out[url] = (final, phones, doc)
    return out


def test_page_phones_tel_first(spark, sf):
    pages = latest_pages(sf)
    expect = sorted((u, p[0] if p else None) for u, (_, p, _) in pages.items())
    assert spark_rows(crawl_jobs.page_phones_tel_first(spark, sf), ["request_url", "phone"]) == expect


def canonical(u, strip=True):
    u = u.strip()
    if not (u.startswith("http://") or u.startswith("https://")):
        u = "https://" + u
    scheme, rest = u.split("://", 1)
    auth = re.match(r"[^/?#]*", rest).group(0)
    path = re.match(r"[^?#]*", rest[len(auth):]).group(0)
    path = re.sub(r";[^/]*$", "", path)
    if strip and path != "/" and path.endswith("/"):
        path = path[:-1]
    return f"{scheme}://{auth}{path}"


def origin(u):
    return re.match(r"^[^:/?#]*://[^/?#]*", u).group(0)


def host(u):
    return re.search(r"//([^/?#]*)", u).group(1).lower() if "//" in u else None


def url_first(website, pages):
    start = canonical(website)
    for cand in (start, origin(start)):
        if cand in pages:
            site = canonical(pages[cand][0])
            phone = None
            for u in [cand] + [origin(start) + p for p in CONTACT_PATHS_URL_FIRST]:
                if u in pages and pages[u][1]:
                    phone = pages[u][1][0]
                    break
            return site, phone
    return start, None


def test_enrich_sites_url_first(spark, sf):
    pages = latest_pages(sf)
    expect = []
    for ord_, website, phone in rows(sf, "SELECT ord, website, phone FROM listings"):
        w = website.strip() if website and website.strip() and website.strip().lower() not in ("nan", "none") else None
        p = phone if phone and phone.strip() and phone.strip().lower() not in ("nan", "none") else None
        if w is None:
            expect.append((ord_, None, p, False, False))
            continue
        h = host(w)
        if h and any(d in h for d in DIRECTORY_HOSTS):
            if w not in pages:
                site, found = w, None
            elif pages[w][1]:
                site, found = w, pages[w][1][0]
            else:
                brand = next((x for x in pages[w][2].links if (x.startswith("http://") or x.startswith("https://"))
                              and not any(b in (host(x) or "") for b in DIRECTORY_HOSTS + BANNED_CRAWL)), None)
                site, found = url_first(brand, pages) if brand else (w, None)
        else:
            site, found = url_first(w, pages)
        changed = bool(site) and site != w
        filled = p is None and found is not None
        expect.append((ord_, site if changed else website, found if filled else p, changed, filled))
    got = crawl_jobs.enrich_sites_url_first(spark, sf)
    assert spark_rows(got, ["ord", "website", "phone", "website_changed", "phone_filled"]) == sorted(expect)


def search_links_by_query(sf):
    latest = {}
    for sid, query, at, html in rows(sf, "SELECT search_id, query, searched_at, html FROM search_pages"):
        if query not in latest or (at, sid) > latest[query][0]:
            latest[query] = ((at, sid), html)
    links_of, by_search = {}, {}
    for query, ((_, sid), html) in latest.items():
        links_of[query] = cut_links(html)
    for sid, query, at, html in rows(sf, "SELECT search_id, query, searched_at, html FROM search_pages"):
        by_search[sid] = cut_links(html)
    return links_of, by_search


def cut_links(html):
    doc = Document(html)
    new = [e.attrs.get("href", "").strip() for e in doc.elements
           if e.tag == "a" and not e.hidden and e.attrs.get("data-testid") == "result-title-a"]
    classic = [e.attrs.get("href", "").strip() for e in doc.elements
               if e.tag == "a" and not e.hidden and "result__a" in e.attrs.get("class", "").split()]
    cut = [h for h in new if h.startswith("http")][:10]
    if len(cut) < 2:
        cut = (cut + [h for h in classic if h.startswith("http")])[:10]
    return list(dict.fromkeys(canonical(h) for h in cut))


def chosen_links(sf, links_of):
    out = {}
    for ord_, name, city, website in rows(sf, "SELECT ord, name, city, website FROM listings"):
        if not name or not name.strip():
            continue
        if website and website.strip() and website.strip().lower() not in ("nan", "none"):
            continue
        c = city.strip() if city and city.strip() else ""
        for attempt, q in enumerate((f"{name.strip()} {c} NJ dispensary", f"{name.strip()} {c} New Jersey cannabis"), 1):
            if links_of.get(q):
                out[ord_] = (attempt, links_of[q])
                break
    return out


def panel_best(sf):
    from dirweave.config import BLOCK_PANEL
    best = {}
    for pid, name, street, city, opened, html in rows(sf, "SELECT panel_id, name, street, city, opened_at, html "
                                                          "FROM read_parquet('" + os.path.join(sf, "detail_panels.parquet") + "')"):
        doc = Document(html)
        cand = [i for i, e in enumerate(doc.elements) if e.tag == "div" and (
            any(w in e.attrs.get("class", "") for w in ("modal", "panel", "drawer", "inner", "content"))
            or e.attrs.get("role") == "dialog")][:20] or list(range(min(20, len(doc.elements))))
        kept = [i for i in cand if "Directions" in doc.markup(i) or "Website" in doc.markup(i)]
        website = next((h for i in kept for h in doc.element_links(i) if usable(h, BLOCK_PANEL)), None)
        phone = None
        for i in kept:
            tels = [fmt(h) for h in doc.element_links(i) if h.lower().startswith("tel:")]
            tels = [p for p in tels if p]
            texts = [fmt(m.group(0)) for m in re.finditer(PHONE_PATTERN, " ".join(doc.element_lines(i)))]
            texts = [p for p in texts if p]
            if tels or texts:
                phone = (tels or texts)[0]
                break
        if (is_empty(name) and is_empty(street)) or (website is None and phone is None):
            continue
        key = tuple((v or "").strip().lower() for v in (name, street, city))
        if key not in best or (opened, pid) > best[key][0]:
            best[key] = ((opened, pid), website, phone, pid)
    return best


STRICT = re.compile(r"^\s*([\w.\-#&' ]+\d[\w.\-#&' ]*),\s*([A-Za-z.\- &'()]+),\s*(NJ)\s*(\d{5})?\s*$")


def test_harvest_finder(spark, sf):
    from dirweave.config import BLOCK_TEXT
    per_page = {}
    for (pid, fno), (url, doc) in sorted(frames(sf).items()):
        lines = doc.lines
        links = list(dict.fromkeys(h for h in (urljoin(url, x) for x in doc.links)
                                   if h.startswith("http") and not any(b in h for b in BLOCK_TEXT)))
        found, seen = [], set()
        for pos, text in enumerate(lines):
            m = STRICT.match(text)
            if not m:
                continue
            name = next((lines[p] for p in (pos - 1, pos - 2, pos - 3)
                         if p >= 0 and not STRICT.match(lines[p])), None)
            tokens = [t for t in (name or "").lower().split() if len(t) > 3]
            website = next((h for h in links if any(t in h.lower() for t in tokens)), links[0] if links else None)
            name = name or ""
            key = (name.strip().lower(), m.group(1).strip().lower())
            if key in seen:
                continue
            seen.add(key)
            found.append((pid, fno, pos, name, m.group(1).strip(), m.group(2).strip(), "NJ", m.group(4),
                          website, url))
        per_page.setdefault(pid, {})[fno] = found
    expect = []
    for pid, fr in per_page.items():
        top = fr.get(0, [])
        chosen = top if len(top) >= 10 else [r for f in sorted(fr) for r in fr[f]]
        seen = set()
        for r in sorted(chosen, key=lambda r: (r[1], r[2])):
            if not r[3].strip() or not r[4].strip():
                continue
            key = (r[3].strip().lower(), r[4].strip().lower())
            if key not in seen:
                seen.add(key)
                expect.append(r)
    cols = ["page_id", "frame_no", "pos", "name", "street", "city", "state", "zip", "website", "source"]
    assert spark_rows(page_jobs.harvest_finder(spark, sf), cols) == sorted(expect)


def test_best_frame(spark, sf):
    counts = {}
    for (pid, fno), (url, doc) in frames(sf).items():
        lines, seen = doc.lines, set()
        for pos, text in enumerate(lines):
            if not is_addr(text):
                continue
            name = next((p for p in reversed(lines[:pos]) if len(p.strip()) > 2 and "dispensary" not in p.lower()), None)
            street, city, _, _ = loose(text)
            if name and (street or city):
                seen.add((name.strip().lower(), (street or "").strip().lower()))
        counts.setdefault(pid, []).append((len(seen), fno))
    expect = sorted((pid, max(v)[1], max(v)[0]) for pid, v in counts.items())
    assert spark_rows(page_jobs.best_frame(spark, sf), ["page_id", "frame_no", "n"]) == expect


def test_enrich_sites_origin_first(spark, sf):
    pages_tf = latest_pages(sf)
    union = {}
    for url, (final, _, doc) in pages_tf.items():
        tels = [p for p in (fmt(h) for h in doc.links if h.startswith("tel:")) if p]
        text = [p for p in (fmt(m.group(0)) for m in re.finditer(PHONE_PATTERN, " ".join(doc.lines))) if p]
        union[url] = (final, list(dict.fromkeys(tels + text)))
    from dirweave.config import CONTACT_PATHS_ORIGIN_FIRST
    expect = []
    for ord_, website, phone in rows(sf, "SELECT ord, website, phone FROM listings"):
        w = website.strip() if website and website.strip() and website.strip().lower() not in ("nan", "none") else None
        p = phone if phone and phone.strip() and phone.strip().lower() not in ("nan", "none") else None
        if w is None:
            expect.append((ord_, None, p, False, False))
            continue
        start = canonical(w, strip=False)
        site, found = w, None
        for cand in (origin(start), start):
            if cand in union:
                site = union[cand][0]
                for u in [cand] + [origin(site) + x for x in CONTACT_PATHS_ORIGIN_FIRST]:
                    if u in union and union[u][1]:
                        found = union[u][1][0]
                        break
                break
        changed = bool(site) and site != w
        filled = p is None and found is not None
        expect.append((ord_, site if changed else website, found if filled else p, changed, filled))
    got = crawl_jobs.enrich_sites_origin_first(spark, sf)
    assert spark_rows(got, ["ord", "website", "phone", "website_changed", "phone_filled"]) == sorted(expect)


def listing_websites(sf):
    out = []
    for ord_, website in rows(sf, "SELECT ord, website FROM listings"):
        if website and website.strip() and website.strip().lower() not in ("nan", "none"):
            out.append((ord_, website.strip()))
    return out


def test_url_first_resolution_phones_and_platforms(spark, sf):
    from dirweave.config import PLATFORM_SIGNATURES
    pages = latest_pages(sf)
    resolved, phones, platforms = [], [], []
    for ord_, w in listing_websites(sf):
        start = canonical(w)
        landing = next((c for c in (start, origin(start)) if c in pages), None)
        site = canonical(pages[landing][0]) if landing else start
        resolved.append((ord_, landing, site))
        if landing:
            phone = next((pages[u][1][0] for u in [landing] + [origin(start) + p for p in CONTACT_PATHS_URL_FIRST]
                          if u in pages and pages[u][1]), None)
            phones.append((ord_, phone))
        hosts = [host(start)]
        if landing:
            doc = pages[landing][2]
            for ref in doc.iframes + doc.scripts + doc.links:
                hosts.append(host(urljoin(landing, ref)) if "://" in urljoin(landing, ref) else None)
        label = None
        for h in hosts:
            if h is None:
                continue
            label = next((lab for sig, lab in PLATFORM_SIGNATURES if h == sig or h.endswith("." + sig)), None)
            if label:
                break
        platforms.append((ord_, label))
    assert spark_rows(crawl_jobs.resolve_sites_url_first(spark, sf), ["ord", "landing_url", "site"]) == sorted(resolved)
    assert spark_rows(crawl_jobs.first_contact_phone_url_first(spark, sf), ["ord", "phone"]) == sorted(phones)
    assert spark_rows(crawl_jobs.detect_platforms(spark, sf), ["ord", "platform"]) == \
        sorted(platforms, key=lambda r: (r[0], r[1] or ""))


def test_guess_websites(spark, sf):
    latest = {}
    for u, st, at, html in rows(sf, "SELECT request_url, status, fetched_at, html FROM site_fetches"):
        k = (at, html is not None, html or "")
        if u not in latest or k > latest[u][0]:
            latest[u] = (k, st)
    responds = {u for u, (_, st) in latest.items() if st is not None and st < 400}
    expect = []
    for ord_, name, website in rows(sf, "SELECT ord, name, website FROM listings"):
        if is_empty(name) or not (is_empty(website) or website.strip().lower() in ("nan", "none")):
            continue
        slug = re.sub(r"[^a-z0-9]", "", name.lower())
        if len(slug) < 4:
            continue
        hit = next((u for u in (f"https://{slug}.com", f"https://{slug}.org", f"https://{slug}.net") if u in responds), None)
        if hit:
            expect.append((ord_, hit))
    assert spark_rows(crawl_jobs.guess_websites(spark, sf), ["ord", "website"]) == sorted(expect)


def test_card_contacts(spark, sf):
    latest = {}
    for (pid, fno), (url, doc) in frames(sf).items():
        for c in doc.cards():
            el = doc.elements[c]
            lines = doc.lines[el.line_start:el.line_end]
            if not lines:
                continue
            hrefs = [urljoin(url, h) for h in doc.links[el.link_start:el.link_end]]
            name = next((x for x in lines if x.lower() not in BUTTON_LABELS), None)
            addr = next((x for x in lines if is_addr(x)), None)
            if name is None or addr is None:
                continue
            parts = [p.strip() for p in addr.split(",")]
            street, city = (parts[0], parts[-2]) if len(parts) >= 2 else (None, None)
            website = next((h for h in hrefs if usable(h, BLOCK_CARD)), None)
            tels = [h for h in hrefs if h.lower().startswith("tel:")]
            if tels:
                phone = re.sub(r"[^0-9+]", "", tels[-1])
            else:
                m = re.search(PHONE_PATTERN, " ".join(lines))
                phone = m.group(0) if m else None
            key = tuple((v or "").strip().lower() for v in (name, street, city))
            pos_key = (pid, fno, el.line_start)
            if key not in latest or pos_key > latest[key][0]:
                latest[key] = (pos_key, (name, street, city, website, phone))
    expect = sorted(k + v for k, (_, v) in latest.items())
    cols = ["key_name", "key_street", "key_city", "name", "street", "city", "website", "phone"]
    assert spark_rows(page_jobs.card_contacts(spark, sf), cols) == expect


def test_harvest_medical_lines(spark, sf):
    per_page = {}
    for (pid, fno), (url, doc) in frames(sf).items():
        lines, seen, kept = doc.lines, set(), []
        cands = [h for h in (urljoin(url, x) for x in doc.links)
                 if h.startswith("http") and not any(b in h.lower() for b in BLOCK_IFRAME)]
        category = None
        cat_at = {}
        for pos, text in enumerate(lines):
            cat_at[pos] = category
            for c, labels in CATEGORY_LABELS.items():
                if text.strip().lower() in labels:
                    category = c
        for pos, text in enumerate(lines):
            if not is_addr(text):
                continue
            name = next((p for p in reversed(lines[:pos]) if len(p.strip()) > 2 and "dispensary" not in p.lower()), None)
            context = " ".join(lines[max(0, pos - 3):pos + 4]).lower()
            website = None
            for h in cands:
                dom = re.sub(r"^www\.", "", re.sub(r"^https?://", "", h.lower())).split("/")[0]
                if dom and dom in context:
                    website = h
                    break
            street, city, state, zip_ = loose(text)
            if not name or not (street or city):
                continue
            key = (name.strip().lower(), (street or "").strip().lower())
            if key in seen:
                continue
            seen.add(key)
            kept.append((pid, fno, pos, name, street, city, state, zip_, website, url, cat_at[pos]))
        per_page.setdefault(pid, []).append((len(kept), fno, kept))
    expect = []
    for pid, fr in per_page.items():
        n, fno, kept = max(fr, key=lambda x: (x[0], x[1]))
        expect.extend(r for r in kept if r[-1] == "M")
    cols = ["page_id", "frame_no", "pos", "name", "street", "city", "state", "zip", "website", "source", "category"]
    assert spark_rows(page_jobs.harvest_medical_lines(spark, sf), cols) == sorted(expect)


def test_harvest_medical_cards_numbering(spark, sf):
    rows_out = []
    for (pid, fno), (url, doc) in sorted(frames(sf).items()):
        heads = {}
        for pos, text in enumerate(doc.lines):
            for c, labels in CATEGORY_LABELS.items():
                if text.strip().lower() in labels:
                    heads[pos] = c
        for c in doc.cards():
            el = doc.elements[c]
            lines = doc.lines[el.line_start:el.line_end]
            pos = el.line_start
            category = None
            for p in sorted(heads):
                if p < pos:
                    category = heads[p]
            if not lines or category != "M":
                continue
            hrefs = [urljoin(url, h) for h in doc.links[el.link_start:el.link_end]]
            name = next((x for x in lines if x.lower() not in BUTTON_LABELS), None)
            addr = next((x for x in lines if is_addr(x)), None)
            if name is None or addr is None:
                if len(lines) < 2:
                    continue
                name = name if name is not None else lines[0]
                addr = addr if addr is not None else lines[1]
            street, city, state, zip_ = loose(addr)
            if name and (street or city):
                website = next((h for h in hrefs if usable(h, BLOCK_CARD)), None)
                rows_out.append(((pid, fno, pos), name, street, city, state, zip_, website, url))
    seen, kept = set(), []
    for r in sorted(rows_out, key=lambda r: r[0]):
        key = tuple((v or "").strip().lower() for v in r[1:4])
        if key not in seen:
            seen.add(key)
            kept.append(r[1:])
    expect = [(i + 1,) + r + (None, "M") for i, r in enumerate(kept)]
    cols = ["ord", "name", "street", "city", "state", "zip", "website", "source", "phone", "category"]
    assert spark_rows(page_jobs.harvest_medical_cards(spark, sf), cols) == sorted(expect)


def test_embeds_and_cards(spark, sf):
    from dirweave.config import EMBED_FALLBACK, EMBED_MARKER
    embeds, cards = {}, []
    for (pid, fno), (url, doc) in frames(sf).items():
        embeds.setdefault(pid, EMBED_FALLBACK)
        if fno == 0:
            embeds[pid] = next((src for src in doc.iframes if EMBED_MARKER in src), EMBED_FALLBACK)
        for c in doc.cards():
            el = doc.elements[c]
            lines = doc.lines[el.line_start:el.line_end]
            if lines:
                cards.append((pid, fno, el.line_start, tuple(lines),
                              tuple(urljoin(url, h) for h in doc.links[el.link_start:el.link_end])))
    assert spark_rows(page_jobs.discover_embed(spark, sf), ["page_id", "embed_url"]) == sorted(embeds.items())
    got = sorted((r["page_id"], r["frame_no"], r["pos"], tuple(r["lines"]), tuple(r["hrefs"]))
                 for r in page_jobs.extract_cards(spark, sf).collect())
    assert got == sorted(cards)


def test_links_and_address_lines(spark, sf):
    links, distinct, external, addresses = [], {}, [], []
    for (pid, fno), (url, doc) in frames(sf).items():
        for pos, h in enumerate(doc.links):
            a = urljoin(url, h)
            links.append((pid, fno, pos, h, a))
            distinct.setdefault((pid, fno, h), pos)
            if usable(a, BLOCK_CARD):
                external.append((pid, fno, pos, a))
        addresses += [(pid, fno, pos, t) for pos, t in enumerate(doc.lines) if is_addr(t)]
    assert spark_rows(page_jobs.page_links(spark, sf), ["page_id", "frame_no", "pos", "href", "abs_href"]) == \
        sorted(links)
    assert spark_rows(page_jobs.distinct_links(spark, sf), ["page_id", "frame_no", "href", "pos"]) == \
        sorted(k + (v,) for k, v in distinct.items())
    assert spark_rows(page_jobs.external_links(spark, sf), ["page_id", "frame_no", "pos", "href"]) == sorted(external)
    assert spark_rows(page_jobs.address_lines(spark, sf), ["page_id", "frame_no", "pos", "text"]) == sorted(addresses)


def test_line_pairing_queries(spark, sf):
    from dirweave.config import BLOCK_TEXT
    pairs, bounded, contexts, named = [], [], [], []
    for (pid, fno), (url, doc) in frames(sf).items():
        lines = doc.lines
        finder = list(dict.fromkeys(h for h in (urljoin(url, x) for x in doc.links)
                                    if h.startswith("http") and not any(b in h for b in BLOCK_TEXT)))
        for pos, text in enumerate(lines):
            if is_addr(text):
                name = next((p for p in reversed(lines[:pos]) if len(p.strip()) > 2 and "dispensary" not in p.lower()),
                            None)
                pairs.append((pid, fno, pos, text, name))
                contexts.append((pid, fno, pos, " ".join(lines[max(0, pos - 3):pos + 4]).lower()))
            if STRICT.match(text):
                name = next((lines[p] for p in (pos - 1, pos - 2, pos - 3) if p >= 0 and not STRICT.match(lines[p])),
                            None)
                bounded.append((pid, fno, pos, text, name))
                tokens = [t for t in (name or "").lower().split() if len(t) > 3]
                named.append((pid, fno, pos, next((h for h in finder if any(t in h.lower() for t in tokens)),
                                                  finder[0] if finder else None)))
    cols = ["page_id", "frame_no", "pos", "address", "name"]
    assert sorted(spark_rows(page_jobs.pair_names(spark, sf), cols), key=key) == sorted(pairs, key=key)
    assert sorted(spark_rows(page_jobs.pair_names_bounded(spark, sf), cols), key=key) == sorted(bounded, key=key)
    assert spark_rows(page_jobs.line_context(spark, sf), ["page_id", "frame_no", "pos", "context"]) == sorted(contexts)
    assert sorted(spark_rows(page_jobs.link_by_name(spark, sf), ["page_id", "frame_no", "pos", "website"]), key=key) == \
        sorted(named, key=key)
