"""DataFrame -> DataFrame operators for cleaning, RFM, features, churn, reports and segmentation."""
