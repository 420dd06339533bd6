"""Core inventory plans: current trees, validation, history and sampling."""
