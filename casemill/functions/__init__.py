"""Column expressions: text, JSON documents, drug names, reports and labels."""
