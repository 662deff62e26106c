"""Spark ML jobs over fleet data: classifiers, clusters, anomaly scores."""
