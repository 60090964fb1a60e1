"""Jobs for the scraped clothing catalogue."""
