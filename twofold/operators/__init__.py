"""The estimation steps and the reports built on them."""
