"""Operators that prepare text for training language models: deduplication, filtering, counting,
mixing, packing and nearest-neighbour search over tables of documents."""
