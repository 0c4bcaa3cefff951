"""Training, tuning, evaluation and explanation of classifiers that predict on-time resolution."""
