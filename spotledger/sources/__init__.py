"""Readers for input tables, rule tables, export drop folders and workbook folders."""
