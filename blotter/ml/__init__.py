"""Arrest prediction with MLlib: labelled feature rows, a hash-based split, three
classifiers, their evaluation on held-out rows, tuning and saved-model scoring."""
