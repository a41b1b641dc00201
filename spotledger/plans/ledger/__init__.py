"""Plans that combine, audit and report on finished run sheets."""
