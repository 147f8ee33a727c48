"""DataFrame-to-DataFrame operators: cleaning, labels, features, splits,
folds, ranking, metrics, scoring and checked lookup joins."""
