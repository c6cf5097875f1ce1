"""Dashboard reports and analyst worklists."""
