"""Jobs that turn raw documents, web pages and conversations into training data."""
