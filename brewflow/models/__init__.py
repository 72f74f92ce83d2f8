"""Models trained on the product table to infer values it does not contain."""
