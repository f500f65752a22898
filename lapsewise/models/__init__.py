"""Tree ensembles: training, scoring, feature importances, explanations and validation."""
