"""Reference data for detecting and replacing personal names."""

# Common given names by script and gender. A replacement is drawn from the same list as the original name.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Barbara Camille Carmen Claudia Dolores Elizabeth Emily Emma Fatima Françoise Gabriele
        Isabel Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria María Marie Mary Monika Nancy
        Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan Sylvie Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Andrew Antonio Carlos Charles Daniel David Francisco François George Jacques James Javier John
        José Joseph Juan Jürgen Klaus Manuel Matthew Michael Miguel Mohammed Paul Peter Philippe Pierre Rahul
        Richard Robert Stefan Steven Thomas William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics that precede a surname.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra г-жа г-н".split()

# (masculine, feminine) suffix pairs for gendered surnames.
SURNAME_SUFFIXES = [
    ("ev", "eva"),
    ("ov", "ova"),
    ("ski", "ska"),
    ("ев", "ева"),
    ("ин", "ина"),
    ("ов", "ова"),
    ("ский", "ская"),
    ("άκης", "άκη"),
    ("όπουλος", "οπούλου"),
]
