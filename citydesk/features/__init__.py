"""Features for predicting whether a request closes within seven days."""
