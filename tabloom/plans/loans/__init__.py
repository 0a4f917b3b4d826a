"""Jobs that predict whether a loan applicant will default."""
