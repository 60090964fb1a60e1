"""Jobs for the passenger dataset."""
