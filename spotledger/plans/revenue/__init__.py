"""Revenue reports and billing documents computed directly from landed export rows."""
