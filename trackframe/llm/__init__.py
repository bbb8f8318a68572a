"""Training data preparation for language models. Nothing else in the library depends on this package.

Operators take a DataFrame and the names of its input columns. Operators that add columns overwrite existing columns
of the same name and preserve all others. Token ids are stored as ``binary``: little-endian unsigned 32-bit integers,
the layout that trainers memory-map. Use ``frames.id_array`` to convert them to an array.
"""
