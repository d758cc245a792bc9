"""Column expressions: lenient parsing, timestamps, code decoding, text and projection."""
