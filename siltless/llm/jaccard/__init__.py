"""Exact Jaccard similarity self-join over word shingles, using count-vector R-trees."""

from siltless.llm.jaccard.join import (
    SimilarPairs,
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)

__all__ = [
    "SimilarPairs",
    "drop_near_duplicates",
    "similar_pairs",
    "similarity_components",
]
