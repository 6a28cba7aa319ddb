"""Account spend: the metrics that offers are based on, and analyses for choosing cut-offs."""
