"""Graph analysis of accounts connected through shared merchants."""
