"""DataFrame operators that the reports and checks are composed of."""
