"""Statistical and machine learning models of disk failure."""
