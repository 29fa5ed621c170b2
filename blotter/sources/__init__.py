"""Readers and writers: the typed tables, the raw export lines and the partial-count text
that earlier map/reduce runs exchanged."""
