"""Models that impute missing values. Each labelled row is predicted by a model that was not trained on its label."""
