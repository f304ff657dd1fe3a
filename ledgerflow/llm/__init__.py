"""Operators that prepare training text at scale: language identification, main
text of web pages, near and exact duplicate removal, web archives, mixing,
vector search, licence and benchmark checks, and address filters."""
