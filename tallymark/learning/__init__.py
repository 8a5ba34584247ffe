"""Models for grade forecasting, score imputation, segmentation and data entry error detection."""
