"""Preparing text for training language models: filters, de-duplication,
classifiers, mixing and chat rendering, each as a Spark job."""
