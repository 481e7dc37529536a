"""Model-based alternatives to the fixed rules: imputation, price estimation, segmentation and forecasting."""
