"""Training, evaluating and explaining models of session volume."""
