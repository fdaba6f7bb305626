"""End-to-end plans: each function takes a session and the folder holding the
raw tables, builds one lazy plan from them and returns its DataFrame. Plans
that must store a table write it under the session's shared folder and
return what was read back."""
