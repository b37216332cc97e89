"""DataFrame -> DataFrame operators of the flow model."""
