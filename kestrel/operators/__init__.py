"""DataFrame operators: ratings and cells, factors, strata, points, models, ADMM, SVD."""
