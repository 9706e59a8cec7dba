"""Reports, chart datasets and jobs built from the generic operators."""
