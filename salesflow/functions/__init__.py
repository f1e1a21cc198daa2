"""Column expressions for JSON documents, SOAP bodies, money, text and time."""
