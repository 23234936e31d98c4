"""Small models trained on full tables. Each pass is one Spark job that sums a fixed-size matrix."""
