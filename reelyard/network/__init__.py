"""The collaboration graph of directors and writers, with an edge between people who share a title.

Any id in a crew list counts as a person, and duplicate rows or list items do not affect results.
A single large crew can produce millions of edges, so jobs operate on person-title credits and only
generate person pairs for small teams.
"""
