"""Jobs for the used vehicle listings dataset."""
