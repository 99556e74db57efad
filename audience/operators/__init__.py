"""DataFrame-to-DataFrame steps: row selection, profiles, delivered-line parsing,
the feature encoder, trainers (Naive Bayes, gradient descent, L-BFGS) and metrics."""
