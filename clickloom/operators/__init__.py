"""DataFrame transformations for analytics.

``joins``, ``sequences``, ``ranges`` and ``graphs`` are generic operators that stay parallel under
key skew. The other modules build on them to implement e-commerce transformations.
"""
