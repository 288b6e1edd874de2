"""Reports, audits and analyses of rooms and students, implemented as DataFrame transformations."""
