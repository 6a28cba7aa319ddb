"""Campaign outcome and cost measurement, experiment validation and email compliance audits."""
