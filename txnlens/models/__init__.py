"""Models trained on payment data and analyst labels."""
