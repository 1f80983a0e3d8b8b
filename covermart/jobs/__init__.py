"""Jobs that publish the feature table."""
