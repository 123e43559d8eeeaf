"""Models trained on the film table for prediction, explanation, segmentation and anomaly detection."""
