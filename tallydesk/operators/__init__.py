"""DataFrame transformations that depend on neither the system clock nor input paths.

``picking``, ``ordered``, ``spans``, ``percentiles``, ``graphs`` and ``spines`` are generic
building blocks that are robust to key skew. The other modules use them to implement the help
desk's reports and analyses.
"""
