"""Pluggable models: embedder and answer model protocols, offline implementations and HTTP clients."""
