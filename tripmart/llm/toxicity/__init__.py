"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Noisy labeling functions (``voters``) flag texts using word lists, lexicons mined from labeled texts
(``terms``) and regex patterns. A generative ``label_model`` estimates their accuracies and correlations,
and combines their votes into posterior labels. A linear ``classifier`` trained on those labels
produces the final score.
"""
