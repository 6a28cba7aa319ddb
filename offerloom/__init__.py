"""Campaign audiences, onboarding journeys and campaign measurement for a card issuer, on Spark."""

__version__ = "0.1.0"
