"""The days-to-stock-out model: feature selection, SKU coding and
gradient-boosted trees, with persistence and split-gain importance."""
