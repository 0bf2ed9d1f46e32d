"""Value and churn models, trained so that all folds and hyperparameter settings share each pass over the data."""
