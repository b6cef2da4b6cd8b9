"""Jobs for credit applications and loan histories."""
