"""The onboarding journey for new accounts: three daily tables and performance analyses."""
