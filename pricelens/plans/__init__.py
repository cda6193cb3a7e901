"""Jobs and reports: compositions of the operators over a data root."""
