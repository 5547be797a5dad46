"""Feature preparation, the random forest sales model, feature scoring and supplier clustering."""
