"""Column expressions: day keys, strict parsing, output formats and packed item lists."""
