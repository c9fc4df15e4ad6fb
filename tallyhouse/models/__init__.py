"""Models trained on postings: segmentation, forecasting, classification and anomaly detection."""
