"""Scalar column functions: value texts, IRIs and JSON framing helpers."""
