"""Column-expression building blocks: text cleanup, list-literal decoding and date patterns."""
