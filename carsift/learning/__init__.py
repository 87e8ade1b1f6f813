"""Machine learning jobs that fit predictors, segments, weights and page layouts to the catalogue."""
