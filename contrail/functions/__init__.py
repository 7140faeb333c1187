"""Column expressions: text cleaning, wire format, flight time, language and labels."""
