"""Models trained on Spark: churn prediction, risk factors, price estimation and segmentation."""
