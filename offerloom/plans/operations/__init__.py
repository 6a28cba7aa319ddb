"""Daily operations: the model run, mailing platform extracts, feed loads and release checks."""
