"""Column expressions: Unicode text handling and parsing grammars, ciphers and keyed hashes, canonical JSON."""
